"""Tests for the text corpus preprocessing operators."""
