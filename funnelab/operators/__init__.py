"""Lazy DataFrame -> DataFrame operators over stored events and user funnels."""
