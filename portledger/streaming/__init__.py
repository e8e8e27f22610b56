"""Structured Streaming jobs.

Extracts overlap and rows can arrive days late, so no job drops data based on a watermark. Streaming state holds only
recent data, and older data is read from stored tables. Each job keeps its checkpoint and tables under one folder and
resumes from there on restart.
"""
