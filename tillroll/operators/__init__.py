"""Distributed building blocks shared by the warehouse jobs and reports."""
