"""DataFrame operators: cleaning, keys, quality rules, audit folds and analysis."""
