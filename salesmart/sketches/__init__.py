"""Approximate queries based on data sketches and sampling."""
