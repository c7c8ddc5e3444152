"""Jobs that read from and write to caller-supplied paths. Run them with ``python -m gaugewatch``."""
