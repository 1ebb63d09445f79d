"""Readers for landed bars, vendor replies, CSV lines and the snapshot store."""
