"""Additive effects model: a global mean plus one regularized effect per categorical key."""
