"""Exact session reports. All expect logs with non-null values in the four required fields."""
