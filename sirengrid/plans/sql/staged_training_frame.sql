SELECT * FROM training_frame
