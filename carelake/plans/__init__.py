"""The health models and analyses, composed from generic operators."""
