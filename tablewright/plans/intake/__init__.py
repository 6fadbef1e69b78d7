"""Document intake: validate file names and store the files by date, type and customer."""
