"""Jobs that compute estimates from sketches and machine learning models."""
