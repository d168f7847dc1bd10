"""Flagfall: a Spark lakehouse for taxi trips that are published as monthly files."""

__version__ = "0.2.0"
