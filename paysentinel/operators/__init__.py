"""DataFrame -> DataFrame operators: filters, rules, windows, aggregates,
joins, detectors, flag assembly and model-review decoding."""
