"""Column expressions over images, bitmaps and labels."""
