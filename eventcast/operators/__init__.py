"""DataFrame-to-DataFrame building blocks: revisions, cleaning, panels, features, splits, metrics, models, statistics."""
