"""Mutable tables: order lines, sales totals per employee, and updates and deletes."""
