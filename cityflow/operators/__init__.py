"""Reusable DataFrame operators: flattening, latest-wins, top-n, trailing windows, day-bucketed
ordered comparisons, time spines, extracts and upserts."""
