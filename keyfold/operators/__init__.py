"""Operators built from DataFrame primitives, each safe under hot keys."""
