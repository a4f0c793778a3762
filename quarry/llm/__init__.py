"""Operators that prepare training text: formatting, language, quality,
de-duplication, decontamination, token files and packing."""
