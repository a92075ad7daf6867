"""Machine learning models for suggestions and predictions. They never modify published tables."""
