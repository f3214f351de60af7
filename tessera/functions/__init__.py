"""Reusable Column expressions.  Every function here builds a JVM-side expression, so
callers stay inside whole-stage code generation; nothing runs Python per row."""
