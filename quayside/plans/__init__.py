"""End-to-end load pipelines, each composed of a source, operators and a sink."""
