"""Composable DataFrame transformations that take tables rather than paths."""
