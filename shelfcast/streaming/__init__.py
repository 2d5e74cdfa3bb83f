"""Structured Streaming jobs that keep stored tables current.

A sale may be booked months late and must still count, so no watermark could ever close a day. The jobs therefore
keep their running totals in the stored tables rather than in executor state: each micro-batch is summed up first,
merged with the stored rows it touches, and committed as one load.
"""
