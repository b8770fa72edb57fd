"""Operators that prepare web text, vectors and pages for language-model training."""
