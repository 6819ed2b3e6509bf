"""Jobs and models for the weather data lake, built on DataFrames and a warehouse."""
