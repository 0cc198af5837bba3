"""The model chain and the published queries built on it."""
