"""Batch and streaming decoding and validation of file notifications and topic messages."""
