"""Loading race feeds as they are delivered, with Structured Streaming."""
