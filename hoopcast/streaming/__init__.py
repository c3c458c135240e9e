"""The nightly load as a Structured Streaming query over landed pages."""
