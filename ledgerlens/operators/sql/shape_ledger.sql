SELECT * FROM {shaped}
