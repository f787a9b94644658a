"""Readers for raw deliveries, and readers and writers for the trip store and reports."""
