"""Tests for the waybill library."""
