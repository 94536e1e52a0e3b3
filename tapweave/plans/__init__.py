"""Lazy DataFrame plans for ticket linking and its variants."""
