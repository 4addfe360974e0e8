"""The library version, also used as the default value of the version audit column."""

VERSION = "0.1.0"
