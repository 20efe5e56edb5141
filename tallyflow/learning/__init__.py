"""Models trained on count features for genres, professions, topics and word similarity."""
