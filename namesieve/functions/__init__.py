"""Native Spark column builders: characters, single-name features, part features, scores."""
