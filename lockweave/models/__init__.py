"""Models trained on lock history: risk, delays, forecasts, demand and behaviour clustering."""
