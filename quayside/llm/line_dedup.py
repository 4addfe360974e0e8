"""Template-based removal of boilerplate lines, using only DataFrame operations.

Lines are parsed the way Drain parses logs (He et al., 2017). Numbers and addresses are masked, and a fixed-depth
tree routes each line to a leaf by its token count and leading tokens. Within a leaf, a position whose token is much
rarer than the rest of its line is a variable field. Variants of a more common template are merged into it, and each
unmatched line is assigned to the closest recurring template that it matches. Aggregations replace Drain's sequential
pass, so the result does not depend on row order and no leaf is ever collected into a single task. Tables that grow
with the corpus use shuffle joins, where adaptive query execution handles skew from hot lines. Frequent leaves are
computed first and broadcast if there are few enough.

Lines are only compared within their leaf, so they are stored as strings and tokenized only in steps that have
another line from the same leaf to compare against.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import any_of, bind_once
from quayside.llm.frames import document_key, join_findings
from quayside.llm.text import count_matches, split_lines
from quayside.operators.joins import join_group_stats
from quayside.storage import materialize, materialize_with_metrics

WILDCARD = "<*>"
_VALUE_INDICATOR_PATTERN = r"[0-9@:](?:(?<!:)|//)"
_VALUE_TOKEN_PATTERN = rf"(?<!\S)\S*?{_VALUE_INDICATOR_PATTERN}\S*+"
_OTHER_WHITESPACE = "\t\v\f\r"
# Maximum number of frequent leaves to broadcast when selecting their lines. Above this, use a shuffle join.
_BROADCAST_EXAMPLES = 500_000


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising lines into templates and deciding which templates are recurring.

    The first `leading_tokens` tokens of a line are part of its tree path and are never generalised. Apart from masked
    values, a template has at most one variable field per `tokens_per_field` tokens. A line matches a template if its
    words in those fields plus any other mismatches stay within that limit.

    Short lines can match by chance, so their templates must appear in at least `min_documents` documents. Templates
    longer than `short_tokens` tokens only need `min_documents_long`.
    """

    leading_tokens: int = 2
    tokens_per_field: int = 4
    min_documents: int = 5
    short_tokens: int = 50
    min_documents_long: int = 2

    def leaf(self, line: Column, n_tokens: Column) -> Column:
        """Return the leaf hash of a whitespace-normalized line, masking it only if a leading token is a value."""
        prefix, masked_prefix = (
            F.substring_index(text, " ", self.leading_tokens)
            for text in (line, _mask_values(line))
        )
        return F.xxhash64(
            n_tokens,
            F.when(prefix.rlike(_VALUE_INDICATOR_PATTERN), masked_prefix).otherwise(
                prefix
            ),
        )

    def fields_allowed(self, n_tokens: Column) -> Column:
        return (n_tokens / self.tokens_per_field).cast("int")

    def documents_needed(self, n_tokens: Column) -> Column:
        is_long = n_tokens > self.short_tokens
        return F.when(
            is_long, min(self.min_documents_long, self.min_documents)
        ).otherwise(self.min_documents)

    def stretches(self, lines: DataFrame, text: str) -> DataFrame:
        """Explode `lines` into one row per token segment, replacing column `text` with a `stretch` blocking key.

        The key hashes the segment together with its index and leaf. A line has one more segment than its maximum
        number of fields. All lines of a template share any segment that has no field, so a line whose segments are
        all rare has no recurring template. This avoids counting ordinary prose token by token.
        """
        n_tokens = F.col("n_tokens")
        segment_index = F.col("number")
        n_segments = self.fields_allowed(n_tokens) + 1
        n_remaining = F.greatest(n_tokens - self.leading_tokens, F.lit(0))
        start, end = (
            (bound.cast("long") * n_remaining / n_segments).cast("int")
            for bound in (segment_index, segment_index + 1)
        )
        segment_hash = F.xxhash64(
            "leaf",
            segment_index,
            F.slice("tokens", self.leading_tokens + start + 1, end - start),
        )
        tokenized = lines.withColumn("tokens", _tokenize(F.col(text)))
        exploded = tokenized.withColumn(
            "number", F.explode(F.sequence(F.lit(0), n_segments - 1))
        )
        return exploded.withColumn("stretch", segment_hash).drop(
            text, "tokens", "number"
        )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> tuple[DataFrame, DataFrame]:
    """Return the templates that meet the document frequency threshold for their length, and their lines.

    Templates have `template_id`, `template`, `n_documents` and `first_document`, the key of the document with the
    lowest id. Lines have `template_id`, the `document` key and a zero-based `line_no`. Blank lines have no template.
    """
    lines, forms = _deduplicate_lines_and_forms(_get_frequent_leaf_lines(docs, tree))
    forms = materialize(
        _with_patterns(_find_candidate_forms(forms, tree), tree), "worded-forms"
    )
    patterns = _merge_similar_patterns(forms, tree)
    recurring_forms = _find_recurring_forms(lines, forms, patterns, tree)
    lines = materialize(
        lines.join(recurring_forms.hint("merge"), "form").drop("form"),
        "templated-lines",
    )
    templates = patterns.select(
        F.col("wording_id").alias("template_id"), F.col("wording").alias("template")
    )
    return (
        materialize(
            templates.join(
                _compute_document_frequency(lines, "template_id"), "template_id"
            ),
            "recurring-templates",
        ),
        lines,
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = True,
    report_as: str = "dropped_lines",
) -> DataFrame:
    """Remove lines matching recurring templates from `text` and list their line numbers in the `report_as` column.

    With `keep_first`, the document with the lowest id keeps a template's lines, so one copy of heavily duplicated
    content is retained. Every row is returned: null text stays null, text that loses all its lines becomes empty,
    and the remaining lines are unchanged. Rows with the same id and text count as one document and get the same
    result. Null ids sort first.
    """
    templates, lines = find_recurring_lines(docs, tree)
    if keep_first:
        lines = lines.join(templates, "template_id").filter(
            F.col("document") != F.col("first_document")
        )
    dropped = lines.groupBy("document").agg(
        F.sort_array(F.collect_list("line_no")).alias(report_as)
    )
    annotated = join_findings(
        docs, materialize(dropped, "dropped-lines").hint("merge"), report_as
    )
    text = F.col("text")
    line_numbers = F.col(report_as)
    return annotated.withColumn(
        "text",
        F.when(F.size(line_numbers) > 0, _remove_lines(text, line_numbers)).otherwise(
            text
        ),
    )


def _normalize_whitespace(line: Column) -> Column:
    """Trim a line and collapse each run of whitespace to a single space."""
    needs_collapsing = any_of(
        line.contains(whitespace) for whitespace in ("  ", *_OTHER_WHITESPACE)
    )
    return F.trim(
        F.when(needs_collapsing, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _tokenize(line: Column) -> Column:
    return F.split(line, " ")


def _count_tokens(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def _mask_values(line: Column) -> Column:
    """Mask the values in a whitespace-normalized line. Lines that are mostly values, such as table rows, are unchanged."""
    n_values = count_matches(line, rf"{_VALUE_INDICATOR_PATTERN}\S*+")
    has_enough_words = 3 * n_values <= 2 * _count_tokens(line).cast("long")
    is_plain_text = line.rlike(r"\A[^0-9@/]*+\z")
    return F.when(
        ~is_plain_text & has_enough_words,
        F.regexp_replace(line, _VALUE_TOKEN_PATTERN, WILDCARD),
    ).otherwise(line)


def _route_lines_to_leaves(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank `line`, whitespace-normalized, with its `document`, `line_no`, `n_tokens` and `leaf`."""
    line = F.col("line")
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    )
    lines = lines.filter(
        F.ltrim(line, F.lit(f" {_OTHER_WHITESPACE}")) != ""
    ).withColumn("line", _normalize_whitespace(line))
    return lines.withColumn("n_tokens", _count_tokens(line)).withColumn(
        "leaf", tree.leaf(line, F.col("n_tokens"))
    )


def _get_frequent_leaf_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the masked lines of leaves large enough for a recurring template, with each line's hash as `form`."""
    lines = _route_lines_to_leaves(docs, tree)
    leaf_counts = lines.groupBy(
        "leaf", tree.documents_needed(F.col("n_tokens")).alias("needed")
    ).count()
    frequent_leaves = leaf_counts.filter(F.col("count") >= F.col("needed")).select(
        "leaf"
    )
    frequent_leaves, metrics = materialize_with_metrics(
        frequent_leaves, "frequent-leaves", n=F.count("*")
    )
    leaf_lines = lines.join(
        frequent_leaves.hint(
            "broadcast" if metrics["n"] <= _BROADCAST_EXAMPLES else "merge"
        ),
        "leaf",
    )
    masked = leaf_lines.withColumn("line", _mask_values(F.col("line")))
    return materialize(masked.withColumn("form", F.xxhash64("line")), "crowded-lines")


def _deduplicate_lines_and_forms(leaf_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct line occurrences, and the distinct forms with `n_lines`. `n_rows` includes duplicate rows."""
    lines = materialize(
        leaf_lines.groupBy("document", "line_no", "form").count(), "line-places"
    )
    counts = lines.groupBy("form").agg(
        F.count("*").alias("n_lines"), F.sum("count").alias("n_rows")
    )
    forms = leaf_lines.select("form", "leaf", "n_tokens", "line").distinct()
    return lines.drop("count"), materialize(
        forms.join(counts.hint("merge"), "form"), "line-forms"
    )


def _find_candidate_forms(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the `forms` that contain a frequent segment. Forms that are frequent themselves skip the segment lookup."""
    is_frequent = F.col("n_rows") >= tree.documents_needed(F.col("n_tokens"))
    rare_forms = forms.filter(~is_frequent)
    by_segment = tree.stretches(_filter_by_leaves(forms, rare_forms), "line").groupBy(
        "stretch", "n_tokens"
    )
    frequent_segments = (
        by_segment.agg(F.sum("n_rows").alias("n_rows"))
        .filter(is_frequent)
        .select("stretch")
    )
    matched = tree.stretches(rare_forms, "line").join(
        materialize(frequent_segments, "frequent-stretches").hint("merge"), "stretch"
    )
    matched = rare_forms.join(matched.select("form").distinct(), "form", "left_semi")
    return materialize(
        forms.filter(is_frequent).unionByName(matched).drop("n_rows"), "candidate-forms"
    )


def _filter_by_leaves(lines: DataFrame, reference: DataFrame) -> DataFrame:
    return lines.join(
        materialize(reference.select("leaf").distinct(), "leaves"), "leaf", "left_semi"
    )


def _find_variable_positions(forms: DataFrame) -> DataFrame:
    """Return one row per form and `position` that varies within its leaf. `slot` hashes the leaf, position and token.

    At every other position, a token's support is `full_support`, the number of lines in the leaf.
    """
    line, position = F.col("line"), F.col("position")
    leaf_stats = forms.groupBy("leaf").agg(
        F.count("*").alias("n_forms"),
        F.sum("n_lines").alias("full_support"),
        F.min(line).alias("example"),
    )
    compared = forms.join(
        materialize(leaf_stats.filter(F.col("n_forms") > 1), "leaf-examples").hint(
            "merge"
        ),
        "leaf",
    )
    compared = compared.withColumn("example", _tokenize(F.col("example")))
    compared = compared.select(
        "*", F.posexplode(_tokenize(line)).alias("position", "token")
    )
    mismatches = compared.filter(F.col("token") != F.get("example", position)).select(
        "leaf", "full_support", position
    )
    mismatches = (
        mismatches.distinct()
        .groupBy("leaf", "full_support")
        .agg(F.collect_list(position).alias("positions"))
    )
    cells = forms.join(
        materialize(mismatches, "disputed-positions").hint("merge"), "leaf"
    )
    cells = cells.withColumn("tokens", _tokenize(line)).withColumn(
        "position", F.explode("positions")
    )
    slot = F.xxhash64("leaf", position, F.get("tokens", position)).alias("slot")
    return materialize(
        cells.select("form", "n_lines", "full_support", position, slot),
        "disputed-cells",
    )


def _with_patterns(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add each form's pattern as `wording`, with `n_fields` tokens replaced by wildcards, and its hash as `wording_id`.

    A token's support is the number of candidate lines in its leaf that have it at that position. A line's
    lowest-support tokens become variable fields if they have at most half the support of every other token.
    """
    line = F.col("line")
    pattern = F.col("wording")
    cells = F.col("cells")
    n_tokens = F.col("n_tokens")
    variable_tokens = _find_variable_positions(forms)
    token_support = variable_tokens.groupBy("slot").agg(
        F.sum("n_lines").alias("support")
    )
    form_support = join_group_stats(
        variable_tokens, materialize(token_support, "token-supports"), ["slot"]
    ).repartition("form")
    form_support = form_support.groupBy("form", "full_support")
    form_support = form_support.agg(
        F.collect_list(F.struct("position", "support")).alias("cells")
    )

    max_fields = tree.fields_allowed(n_tokens)
    default_support = F.when(max_fields < n_tokens, F.col("full_support"))
    fixed_support = F.coalesce(
        F.get(F.sort_array(cells["support"]), max_fields), default_support
    )
    fields = bind_once(
        fixed_support,
        lambda fixed: F.filter(cells, lambda cell: 2 * cell["support"] <= fixed),
    )["position"]
    generalised = bind_once(
        F.sort_array(fields), lambda positions: _replace_with_wildcards(line, positions)
    )
    result = forms.join(form_support.hint("merge"), "form", "left")
    result = result.select(
        *forms.columns,
        F.when(cells.isNull(), line).otherwise(generalised).alias("wording"),
    )
    n_fields = F.when(pattern == line, 0).otherwise(_hamming_distance(line, pattern))
    return result.withColumns({"wording_id": F.xxhash64(pattern), "n_fields": n_fields})


def _merge_similar_patterns(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each pattern (`wording_id`, `wording`) with a `template_id`: the pattern it merges into, or its own id.

    Among patterns that share a segment, the most common is the leader, and another is merged into it if all of its
    lines match the leader. This clusters near-duplicates into one template without an all-pairs comparison. A pattern
    that is a merge target is never merged itself.
    """
    pattern_id = F.col("wording_id")
    pattern = F.col("wording")
    leader_pattern = F.col("leading")
    patterns = forms.groupBy(pattern_id, "leaf", "n_tokens", pattern)
    patterns = patterns.agg(
        F.sum("n_lines").alias("n_lines"), F.max("n_fields").alias("n_fields")
    )
    patterns = materialize(patterns, "wordings")
    candidates = _filter_by_leaves(
        patterns, patterns.groupBy("leaf").count().filter(F.col("count") > 1)
    )
    candidates = materialize(candidates, "rival-wordings")
    rank = F.struct(
        (-F.col("n_lines")).alias("rarity"), "n_fields", pattern_id.alias("template_id")
    )
    segments = tree.stretches(candidates, "wording").select(
        pattern_id, rank.alias("rank"), "stretch"
    )
    leaders = segments.groupBy("stretch").agg(
        F.min("rank").alias("leader"), F.count("*").alias("n_wordings")
    )
    pairs = segments.join(
        materialize(leaders.filter(F.col("n_wordings") > 1), "stretch-leaders"),
        "stretch",
    )
    pairs = (
        pairs.select(pattern_id, "leader", "leader.template_id")
        .filter(F.col("template_id") != pattern_id)
        .distinct()
    )
    pairs = pairs.join(candidates, "wording_id")
    pairs = pairs.join(
        candidates.select(pattern_id.alias("template_id"), pattern.alias("leading")),
        "template_id",
    )
    n_shared_wildcards = _count_positions(
        pattern, leader_pattern, lambda a, b: (a == WILDCARD) & (b == WILDCARD)
    )
    max_distance = _hamming_distance(pattern, leader_pattern) + F.least(
        "n_fields", n_shared_wildcards
    )
    merges = pairs.filter(
        max_distance <= tree.fields_allowed(F.col("n_tokens"))
    ).groupBy("wording_id")
    merges = materialize(
        merges.agg(F.min("leader")["template_id"].alias("template_id")),
        "wording-merges",
    )
    merges = merges.join(
        merges.select(F.col("template_id").alias("wording_id")).distinct(),
        "wording_id",
        "left_anti",
    )
    merged = patterns.drop("n_lines", "n_fields").join(merges, "wording_id", "left")
    return materialize(
        merged.withColumn("template_id", F.coalesce("template_id", pattern_id)),
        "templates",
    )


def _find_recurring_forms(
    lines: DataFrame, forms: DataFrame, patterns: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return each `form` that belongs to a recurring template, with its `template_id`.

    A form whose own template is rare is compared with every recurring pattern that shares a segment with it.
    """
    line = F.col("line")
    pattern = F.col("wording")
    n_tokens = F.col("n_tokens")
    form_templates = forms.join(patterns, "wording_id").select(
        "form", "wording_id", "template_id"
    )
    form_templates = materialize(form_templates, "form-templates")
    pattern_ids = F.explode(
        F.array_distinct(F.array("wording_id", "template_id"))
    ).alias("wording_id")
    doc_freq = _compute_document_frequency(
        lines.join(form_templates.hint("merge"), "form").select(
            "document", pattern_ids
        ),
        "wording_id",
    )
    recurring = patterns.join(doc_freq, "wording_id").filter(
        F.col("n_documents") >= tree.documents_needed(n_tokens)
    )
    recurring = materialize(recurring.select(*patterns.columns), "recurring-wordings")
    templates = recurring.filter(F.col("wording_id") == F.col("template_id")).select(
        "template_id"
    )

    unmatched = forms.join(
        form_templates.join(templates, "template_id", "left_anti"), "form", "left_semi"
    )
    unmatched = materialize(
        unmatched.select("form", "leaf", n_tokens, line), "stray-forms"
    )
    pattern_segments = tree.stretches(
        _filter_by_leaves(recurring, unmatched), "wording"
    ).select("wording_id", "stretch")
    pairs = (
        tree.stretches(unmatched, "line")
        .join(pattern_segments, "stretch")
        .select("form", "wording_id")
        .distinct()
    )
    pairs = pairs.join(unmatched.select("form", line), "form").join(
        recurring, "wording_id"
    )
    distance = _hamming_distance(line, pattern)
    closest_template = F.min(F.struct(distance, "template_id"))["template_id"].alias(
        "template_id"
    )
    fuzzy_matches = (
        pairs.filter(distance <= tree.fields_allowed(n_tokens))
        .groupBy("form")
        .agg(closest_template)
    )
    direct_matches = form_templates.join(templates, "template_id", "left_semi").select(
        "form", "template_id"
    )
    return materialize(direct_matches.union(fuzzy_matches), "recurring-forms")


def _compute_document_frequency(lines: DataFrame, key: str) -> DataFrame:
    docs_by_key = lines.select(key, "document").distinct().groupBy(key)
    return docs_by_key.agg(
        F.count("*").alias("n_documents"), F.min("document").alias("first_document")
    )


def _count_positions(
    left: Column, right: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    return F.size(
        F.array_remove(F.zip_with(_tokenize(left), _tokenize(right), predicate), False)
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return _count_positions(left, right, lambda a, b: a != b)


def _split_at_positions(items: Column, positions: Column) -> Column:
    """Return the slices of `items` before, between and after the sorted `positions`, in linear time."""

    def build_slices(array: Column) -> Column:
        lower_bounds = F.array_prepend(positions, -1)
        upper_bounds = F.array_append(positions, F.size(array))
        return F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(array, low + 2, high - low - 1),
        )

    return bind_once(items, build_slices)


def _replace_with_wildcards(line: Column, positions: Column) -> Column:
    """Replace the tokens at the sorted `positions` of a whitespace-normalized line with wildcards."""
    chunks = _split_at_positions(_tokenize(line), positions)
    prefixed = F.transform(
        chunks,
        lambda chunk, index: F.when(
            index > 0, F.array_prepend(chunk, WILDCARD)
        ).otherwise(chunk),
    )
    return F.array_join(F.flatten(prefixed), " ")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the sorted `line_numbers` from `text`, in time linear in the text length."""
    return F.array_join(
        F.flatten(_split_at_positions(split_lines(text), line_numbers)), "\n"
    )
