"""Data quality checks and profiling for the deliveries and the model built from them."""
