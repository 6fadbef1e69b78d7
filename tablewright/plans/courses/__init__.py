"""Jobs for a course catalogue of modules, authors and prerequisites."""
