"""Text preprocessing for language-model training: filtering, scoring, deduplication and tokenisation.

Operators take and return DataFrames and handle edge cases consistently. Null text is treated as an empty string,
and invalid UTF-8 as U+FFFD. Text is never truncated. Empty input produces empty output. Added columns overwrite
input columns of the same name; all other columns pass through unchanged.
"""
