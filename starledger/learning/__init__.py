"""Machine learning on warehouse data: segments, scores, recommendations, forecasts and alerts."""
