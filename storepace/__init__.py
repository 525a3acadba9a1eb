"""storepace: retail sales planning on Spark.

Turns point-of-sale lines, goals, shift schedules, store hours and a staff
roster into an associate-by-day feature panel, hourly store sales curves,
productivity models and per-associate goal splits, all as DataFrame and MLlib
jobs.
"""

__version__ = "0.1.0"
