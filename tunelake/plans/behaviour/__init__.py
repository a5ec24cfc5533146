"""Listener behaviour analytics: sessions, page journeys, loyalty and listening habits."""
