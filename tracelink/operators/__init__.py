"""DataFrame -> DataFrame operators of contact tracing."""
