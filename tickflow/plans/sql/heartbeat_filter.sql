-- Frames left after dropping those whose text contains "ping".
SELECT frame_id, received_at, frame FROM feed_frames WHERE NOT contains(frame, 'ping')
