"""Structured Streaming jobs: order lines and workbook files arriving over time.

Every job writes through a checkpoint folder that Spark uses to save its progress (the
offsets of processed input, and the state of running aggregates), so a stopped job
resumes where it left off with no input counted twice or lost.
"""
