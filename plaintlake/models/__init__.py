"""Models trained on the complaints: clustering, projections, encoders and classifiers."""
