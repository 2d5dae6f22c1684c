"""Jobs that turn raw text into training data: copies, leaks, language, quality, chat turns and tokens."""
