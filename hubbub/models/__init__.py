"""Models trained on chat data: audience and volume estimates, categories, clusters, topics and recommendations."""
