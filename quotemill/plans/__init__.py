"""Jobs that read landed data, apply the operators and write the results to a warehouse directory."""
