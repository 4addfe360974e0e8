"""Helpers for inspecting physical plans."""

import io
from contextlib import redirect_stdout


def get_formatted_plan(df):
    """Return the formatted physical plan. This is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
