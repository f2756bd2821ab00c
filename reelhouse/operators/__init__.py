"""Generic DataFrame operators: cleaning, deduplication, list parsing,
validation rules, profiling, dimensional loading and run-log summaries."""
