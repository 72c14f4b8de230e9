"""Structured Streaming jobs over a landing folder of raw readings."""
from solarframe.streaming.loggers import stream_logger_file_match, stream_silent_loggers

__all__ = [
    "stream_logger_file_match",
    "stream_silent_loggers",
]
