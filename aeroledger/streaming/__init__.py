"""Structured Streaming loads of the warehouse."""

from aeroledger.streaming.flight_stream import start_flight_fact_stream

__all__ = ["start_flight_fact_stream"]
