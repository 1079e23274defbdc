"""Running results over message feeds and line streams (Structured Streaming)."""
