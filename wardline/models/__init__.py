"""Models and utilities for calling them from Spark tasks.

A model is any picklable callable ``model(prompt, mission, params)`` that returns text or bytes
and raises on failure. ``mission`` is the system prompt. Models should open connections and read
secrets lazily, at call time.
"""
