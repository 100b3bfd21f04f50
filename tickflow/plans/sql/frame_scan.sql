-- Landed socket frames as received.
SELECT frame_id, received_at, frame FROM feed_frames
