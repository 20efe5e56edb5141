"""Disable Hypothesis deadlines, since property tests compete with Spark for resources."""

from hypothesis import settings

settings.register_profile("beside_spark", deadline=None)
settings.load_profile("beside_spark")
