"""Revenue from sold ticket periods and its allocation between the two operators."""
