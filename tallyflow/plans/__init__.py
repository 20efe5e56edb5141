"""Spark plan utilities: size estimation and lineage truncation using the cluster's shared storage."""
