"""DataFrame operators of the telemetry pipeline: validation, rules, state, reports."""
