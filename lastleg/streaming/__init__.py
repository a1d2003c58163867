"""Structured Streaming jobs that keep stored tables up to date.

Events can arrive minutes or months late and must all be processed, so no job drops rows at a watermark.
Each job corrects its stored output instead, and the result is independent of input order and batching.
"""
