"""Training, blending and evaluation of the purchase models."""
