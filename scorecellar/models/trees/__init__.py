"""Classification trees and forests that are grown to full depth and stored in a table."""
