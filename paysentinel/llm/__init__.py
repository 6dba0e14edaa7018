"""Operators that turn a raw document collection into language-model training data."""

from paysentinel.session import ship_by_value

# Executors run these operators' Python functions without having the package installed.
ship_by_value(__name__)
