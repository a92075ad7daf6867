"""Tests for the corpus operators. All texts, pages and URLs in them are synthetic."""
